"""Structured Streaming jobs over the status stream.

All jobs read statuses with a declared schema, run a micro-batch every two
seconds by default (or drain what is available with ``available_now``),
keep their progress in a checkpoint folder and write through idempotent
sinks, so a restart resumes without losing or repeating output.
"""
