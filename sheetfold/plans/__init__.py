"""Batch jobs. Functions named ``run_...`` take an output path and publish their results."""
