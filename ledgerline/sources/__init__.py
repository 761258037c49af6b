"""Reading the lending sources and writing built tables."""
