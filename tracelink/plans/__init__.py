"""Jobs: each reads the tables under a folder, runs operators and returns a DataFrame.

Jobs whose purpose is to change stored state also write it, into the
versioned stores of ``tracelink.sources.store``.
"""
