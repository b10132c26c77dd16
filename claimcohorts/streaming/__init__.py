"""Tables that are updated incrementally as claims and enrollment data arrive.

Claims can arrive years late, so no watermarks are used. Late rows are never dropped, and each table
always matches the batch job's output for the rows processed so far.
"""
