"""wardline: hospital-network analytics on Spark DataFrames.

Reports, parameterised lookups, validated ingest, table mutation and an
audit trail over the hospital tables (hospitals, departments, doctors,
patients, insurers, admissions, treatments, billing, audit log and the
status / submission / request feeds), written as DataFrame jobs so that
Catalyst plans them and Spark distributes them.
"""

AS_OF = "2025-01-01"
