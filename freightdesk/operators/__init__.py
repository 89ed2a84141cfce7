"""DataFrame -> DataFrame building blocks of the dispatch jobs."""
