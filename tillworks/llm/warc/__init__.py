"""Web archives in the WARC 1.1 format (ISO 28500), with segmented and chunked responses.

`framing` parses and serializes individual records. `writer` writes a DataFrame of pages to WARC
files, and `reader` loads WARC files back into a DataFrame.
"""
