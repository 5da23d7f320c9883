"""voxqueue: a transcription work queue run as Spark DataFrame jobs.

The package selects transcription jobs that are ready or due for a retry,
unpacks their JSON recording manifests into audio clips, runs a recognizer
over the clips across the cluster, assembles ordered transcripts, records
results, job states and the audit trail, and rolls completion up to
segments, sections and assignees.

Layout:

* ``schemas``     fixed table schemas, keys and the manifest schema
* ``sources``     typed table reads, audio lookup, versioned table writes
* ``functions``   Column expressions (states, languages, manifests, transcripts)
* ``operators``   DataFrame -> DataFrame steps of a pass
* ``plans``       whole jobs that read a table directory and return a result
* ``streaming``   Structured Streaming drivers of the same steps
"""

__all__ = ["schemas"]
