"""Document scoring with a hashed maximum-entropy language model trained on the corpus.

`classes` builds a hierarchy of word classes from the vocabulary. `maxent` computes probabilities
and gradients on token batches. `training` counts tokens and fits the weights, and `scoring`
applies the trained model.
"""
