"""Multi-step batch jobs that write datasets, models and reports to an output directory."""
