"""Structured Streaming jobs: incremental raw landing and continuously maintained
daily trade totals, both restartable from their checkpoints without loss or
double counting."""
