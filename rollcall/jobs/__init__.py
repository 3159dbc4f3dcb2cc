"""Jobs that publish, land, load and merge data.

When an optional ``target`` is omitted, the job writes to a new directory under the cluster's shared
working directory, so the call is safe to use as a trial run.
"""
