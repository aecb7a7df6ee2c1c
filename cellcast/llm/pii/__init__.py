"""Detect and redact personally identifiable information (PII).

`formats` detects PII that is identifiable by format alone. `candidates` generates a much broader
set of spans, `classifier` scores them by format and context, and `redaction` applies the whole
pipeline to DataFrames of documents.
"""
