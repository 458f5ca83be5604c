"""End-to-end jobs, one module per dataset; each query takes a session and
the folder holding the tables."""
