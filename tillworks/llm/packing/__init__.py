"""Pack documents into fixed-length token sequences, splitting only those that are too long.

`tokens` tokenizes documents into pieces. `complements` builds a bin-packing plan from the histogram
of piece lengths. `sequences` assigns each piece a sequence and an offset according to that plan.
"""
