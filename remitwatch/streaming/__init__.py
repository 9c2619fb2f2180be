"""Structured Streaming jobs that read from a data directory.

Each job processes the available files, or keeps running if its trigger settings (``pace``) specify it, and then
returns its output table. When restarted with the same ``work_dir``, it resumes from its checkpoint without
losing or duplicating rows.
"""
