"""Job plans: the pipeline layers wired together, and one entry per dataset."""
