"""Operators that prepare a corpus for language model training. See README.md in this directory for details.

Unless documented otherwise, an operator returns its input columns followed by the columns it adds. As with
`withColumn`, an output column replaces any input column of the same name. No other column names are reserved.
"""
