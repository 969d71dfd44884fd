"""Structured Streaming jobs that incrementally update a store.

Page views can arrive days late and must not be dropped, so no stream uses a watermark. Each ``*_writer``
function takes a streaming DataFrame from any source and returns a writer. The caller sets the trigger and starts it.
"""
