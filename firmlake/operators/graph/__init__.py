"""Graph algorithms over edge tables with the string columns ``src`` and ``dst``.

None has a depth limit. Each iteration runs a few joins and aggregations and materializes the result in the shared
directory. No step collects all the neighbours of a node, so high-degree nodes are safe.
"""
