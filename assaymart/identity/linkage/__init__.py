"""Probabilistic linkage of orders to patients, based on Fellegi and Sunter, "A Theory for Record Linkage" (1969).

Orders are deduplicated into one record per identity as entered. Candidate pairs are compared field by field. Each
outcome has a match weight, log2(m / u), where m is its probability among matches and u among non-matches. The u
probabilities are estimated from random pairs, and the m probabilities by unsupervised expectation-maximization.
"""
