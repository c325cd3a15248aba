"""The site-to-site link graph and its algorithms.

Iterative algorithms checkpoint their state to the shared scratch directory every few steps, so only those steps are
recomputed if an executor is lost.
"""
