"""Structured Streaming jobs for incoming files and rows.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets the trigger and starts it.
No job uses a watermark, because street sales can arrive a quarter late and must still be included.
"""
