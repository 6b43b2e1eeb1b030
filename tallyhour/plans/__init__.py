"""Batch jobs.

Every job takes a session and a ``source``, which is an input folder or an ``Inputs``, and returns a
DataFrame. Those that depend on the time also take ``as_of``, and those that depend on the programme
take ``terms``. A module's ``__all__`` lists its jobs, and ``sql/<module>/`` states in plain SQL what
they return.

Unless a job says otherwise, it follows the payout method's reading of the sources: text is compared
exactly, every delivered row counts, even a repeated one, null amounts add nothing, and sums are exact.
"""
