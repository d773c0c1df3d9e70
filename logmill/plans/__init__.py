"""The batch jobs. Each is a function of a session and a location that returns a DataFrame.

A location is a log folder or a log home; see :mod:`logmill.sources.home`. Where plain SQL can say what a job
returns, that SQL lies beside the job's code under the job's name, and the tests compare the two.
"""
