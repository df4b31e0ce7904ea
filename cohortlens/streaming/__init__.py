"""Structured Streaming jobs over arriving enrolment records.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or re-applying a record, and keeps
its result table current after each micro-batch.
"""
