"""Models and model selection.

A learner is a function `fit(df, candidates)`. The DataFrame has `features`, `label` and, when several
training sets are fitted together, `trial` columns; the candidates are the hyperparameter settings to
evaluate. It returns one model per trial, whose `predict` outputs one column per candidate. Forest training
is parallelised by group of trees or by node. The other learners aggregate statistics across partitions for
all trials and candidates in the same pass, so a search scans its table a few dozen times in total rather
than a few dozen times per fit.
"""
