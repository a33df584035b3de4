"""Structured Streaming versions of the incremental jobs.

Every job reads its stream from a folder of Parquet files, keeps progress in
a checkpoint location, and runs with an ``availableNow`` trigger: it
processes what has arrived and stops, and the next start resumes from the
checkpoint.  Results never depend on how arrivals were split into batches.
"""
