"""CSV options for round-tripping text unchanged.

By default Spark trims values on write, escapes quotes with a backslash that other tools do not
support, and cannot read line breaks inside quoted fields.
"""

WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {"escape": '"', "multiLine": True}
