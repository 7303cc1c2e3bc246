"""The ranking jobs as Structured Streaming queries over arriving files.

Design:

* Event time is carried by ``withWatermark``.  Rows a filter removes must
  still advance event time, so filters become masks: the key is nulled for
  rows that do not count and ``count(key)`` ignores them.
* Each window's counts are emitted once, in append mode, when the watermark
  passes its end.  All counts of a window therefore arrive in one
  micro-batch, and ranking them there with ``row_number`` is exact.  The
  ranking runs in ``foreachBatch`` on a static frame, so no window's keys
  are gathered into one array.
* Sinks are idempotent per micro-batch: each batch writes its own folder
  (``batch_id=N``) in overwrite mode, so a replayed batch replaces itself.
* Finite input is closed by a marker row, far in the future, sent through a
  control folder the job owns.  It pushes the watermark past every window
  and is masked out, so it never reaches the output.
"""
