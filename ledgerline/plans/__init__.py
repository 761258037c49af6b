"""End-to-end jobs that compose the operators into the warehouse's tables and reports."""
