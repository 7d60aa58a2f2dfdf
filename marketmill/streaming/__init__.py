"""Incrementally update tables as files arrive.

These tables accept arbitrarily late data, so a watermark could never evict streaming state. Running totals are
kept in the stored tables instead, and each micro-batch is merged in as one version of a `KeyedTable`. A version
depends only on its batch and earlier versions, so a batch is safe to replay after a restart.
"""
