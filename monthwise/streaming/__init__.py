"""Tables that are updated incrementally as files arrive.

Each ``maintain_*`` function takes a streaming DataFrame and a folder, processes all available data, and returns
the stored table. Call it again whenever there are new files: a checkpoint in the folder tracks those already
processed. Every update is idempotent and independent of arrival order, so replaying a batch has no effect.

Each ``stream_*`` job backfills one of these tables from the historical data in a data directory.
"""
