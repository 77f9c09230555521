"""Streaming jobs that incrementally update stored tables as files land.

Each job processes the files that have landed since its last run and returns the stored table. When rerun with the same
``out_dir``, it resumes from its checkpoint; with ``every``, it keeps running at that trigger interval instead.
No watermarks are used, because quotes can be corrected years later and headlines can arrive months late.
"""
