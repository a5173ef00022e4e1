"""Continuous variants of the meter rollup and the weather ingest.

Both write Parquet tables batch by batch: a micro-batch has a folder of its
own, which a replay after a failure overwrites.  Together with the
checkpointed source offsets a restart neither loses nor repeats input.
Readers put the batches together, most of them merged beforehand.
"""
