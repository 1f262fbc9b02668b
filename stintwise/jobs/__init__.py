"""Batch jobs for the study. Functions named ``run_*`` write outputs; the others are DataFrame transformations."""
