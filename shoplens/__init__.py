"""shoplens: analytics and data quality for shop databases, as Spark jobs.

Reports, audits, integrity rules, structure discovery, loading and migration
steps and streaming jobs over a shop's tables; see ``shoplens.jobs`` for the
entry points and ``python -m shoplens --list`` for what each job does.
"""
