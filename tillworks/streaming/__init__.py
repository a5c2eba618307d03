"""Structured Streaming jobs that incrementally update results as files arrive.

Each job stores its output and checkpoint in `target`, so rerunning with the same target resumes
it. By default, a job processes all available files, stops, and returns the stored result; with
`every="1 minute"` it keeps running at that trigger interval. `files_per_batch` sets the
micro-batch size.

No job uses a watermark, so late data is never dropped. Input files must appear atomically: write
them under a name starting with `_` or `.` and rename them once complete.
"""
