"""Graph algorithms over carrier route networks.

All carriers and periods are processed together using joins and aggregations keyed by airport, so no
graph is collected into a single task. Each iteration is checkpointed to shared storage.
"""
