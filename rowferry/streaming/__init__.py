"""Streaming exports that commit once per micro-batch and recover safely from restarts."""
