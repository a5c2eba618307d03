"""Customer and product embeddings for recommending products a customer has not yet purchased.

The model uses reciprocal averaging (Hill, Journal of Ecology 61, 1973). A customer's embedding is
the mean of their products' embeddings, and a product's is the mean of its buyers'. After random
initialization, the two updates alternate and the dimensions are decorrelated after each iteration,
so products with similar buyers end up close together. A product's score for a customer is its share
of all purchases times the dot product of their embeddings. The first dimension is constant, so
scores fall back to popularity when a customer's purchases carry little signal.

`model` trains the embeddings (the `taste` column), and `search` finds the top-scoring products.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
