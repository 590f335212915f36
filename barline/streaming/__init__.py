"""Incremental bar maintenance: batch upserts and a checkpointed stream."""
