"""Streaming jobs that update stored tables as files land in the input directories.

They take the same arguments as the batch jobs. By default a job processes all available data and returns its
table; with ``interval`` it keeps running. When restarted with the same ``store_dir``, it resumes from its
checkpoint. No watermark is set, because late rows must never be dropped; state therefore grows with the
number of keys, so use the RocksDB state store on a cluster.
"""
