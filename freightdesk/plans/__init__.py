"""Jobs and reports over a folder of landed tables.

Every public function here takes ``(spark, tables_dir)`` plus optional
settings and returns a lazy DataFrame; nothing is collected.  Functions named
``run_*`` also write their outputs as committed, versioned folders.
"""
