"""Batch jobs. Each takes its inputs and a target directory, writes named subdirectories and returns a report.

Every job is safe to rerun after an interruption. Do not share a target directory between jobs or concurrent runs.
"""
