"""Reports and jobs: the operators composed over the log tables of one folder."""
