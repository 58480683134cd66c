"""Analyses that fit, cluster, link or iterate. Unlike most plans, they run jobs when called."""
