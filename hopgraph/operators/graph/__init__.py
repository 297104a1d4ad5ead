"""Operators on a directed graph represented as `edges(src, dst)`.

Edge tables need no prior cleaning: duplicate rows count once, and rows with a null endpoint are ignored.
A walk may repeat vertices and edges, so it may end at its starting vertex.
"""
