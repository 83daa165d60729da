"""Tables maintained incrementally with Structured Streaming.

Rows can arrive weeks late and must not be dropped, so a watermark could never evict state.
Unbounded state is therefore kept in the target table rather than in executor memory, and each batch
touches only the months it covers. Every sink is idempotent when a batch is replayed.
"""
