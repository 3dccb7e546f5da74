"""DataFrame operators shared by the jobs in ``wardlake.plans``."""
