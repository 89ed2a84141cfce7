"""Structured Streaming forms of the continuous jobs.

Each stream reads landed files as they arrive, keeps its state in Spark's
checkpointed state store (or in committed versions it publishes), and
publishes per micro-batch through :mod:`freightdesk.sources.versions`, so a
restart from the checkpoint neither loses nor doubles anything.  Each
``stream_*`` function runs its stream over the files present (trigger
``availableNow``) and returns the published result; ``start_*`` functions
return the running query for long-lived use.
"""
