"""Jobs over a folder of raw tables, one function per report or job.

Each public function takes ``(spark, data_dir)``: the folder holding the raw
Parquet tables.  Jobs that write lake tables do so under a fresh folder of
the shared checkpoint location unless a ``root`` is given.
"""
