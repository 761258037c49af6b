"""Structured Streaming jobs over landed extracts.

Extracts land as files in a folder, each holding one or more whole loads,
in load order. A stream reads them with the source's declared schema, one
file per micro-batch, and ``foreachBatch`` applies each micro-batch to
state kept in committed tables. The operators apply any number of loads in
``loaded_at`` order exactly as one at a time, so a micro-batch that carries
several loads (a stream catching up) gives the same result. Each commit
records the last load applied: a restarted stream resumes from its
checkpoint, and a micro-batch delivered again changes nothing.
"""
