"""Named jobs: reports, views, procedures, lookups, operational reports and write jobs.

Each job is a function of a ``Tables`` handle (plus parameters) returning a
DataFrame; each also has a ``*_job(spark, root)`` form that reads the tables
under ``root`` with the standard parameters.
"""
