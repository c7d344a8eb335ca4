"""Structured Streaming jobs over landing folders.

* ``landing``    - raw landing and quarantine through the exactly-once file sink
* ``dimensions`` - person and account Type 2 dimensions kept current per
  micro-batch, late rows spliced exactly, replayed batches skipped
"""
