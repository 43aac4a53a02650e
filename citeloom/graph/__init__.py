"""Iterative graph algorithms over the citation network.

Terminology:

- a *node* is a work identified by its vertex id, and an *arc* ``(src, dst)`` is a directed edge;
- an undirected edge (*tie*) is stored once in each direction;
- a *step* propagates values one hop, and a *pass* is the steps between two state snapshots;
- a *module* is a candidate community during community detection, identified by its ``label``;
- a *scope* is the graph being partitioned into modules: the full network or a single cluster;
- *figures* are the metrics of a node or module, such as its mass or flow.
"""
