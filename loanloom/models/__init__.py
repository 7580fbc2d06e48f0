"""Three binary classifiers, each trained with one Spark pass over the full training set per iteration.

MLlib's gradient-boosted trees and factorization machines cannot resume training, so they cannot report
a validation metric after every iteration or use patience-based early stopping without refitting. These
implementations cache the rows on the executors and aggregate only model-sized statistics.
"""
