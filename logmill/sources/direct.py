"""Give tasks direct access to log folders through Arrow file systems, since Python workers cannot use Hadoop's."""

from urllib.parse import quote, urlencode

from logmill.sources.options import Options

# Maps each supported Hadoop URI scheme to its Arrow scheme and the prefix of the Hadoop config keys
# that Arrow cannot apply. For HDFS, Arrow passes all settings through.
_ARROW_SCHEMES = {
    "file": ("file", "fs.file."),
    "s3": ("s3", "fs.s3"),
    "s3a": ("s3", "fs.s3a."),
    "gs": ("gs", "fs.gs."),
    "abfs": ("abfs", "fs.azure."),
    "abfss": ("abfss", "fs.azure."),
    "hdfs": ("hdfs", None),
}


def to_arrow_uri(hadoop_uri: str, options: Options) -> str | None:
    """Convert a Hadoop URI to an Arrow URI, or return ``None`` if the scheme or options require Hadoop."""
    scheme, _, rest = hadoop_uri.partition(":")
    if scheme not in _ARROW_SCHEMES or not options.is_on("directAccess", default=True):
        return None
    (arrow_scheme, conf_prefix), hadoop_conf = (
        _ARROW_SCHEMES[scheme],
        options.hadoop_options,
    )
    if conf_prefix is None:
        return (
            f"{arrow_scheme}:{rest}?{urlencode(hadoop_conf, quote_via=quote)}"
            if hadoop_conf
            else f"{arrow_scheme}:{rest}"
        )
    return (
        None
        if any(key.startswith(conf_prefix) for key in hadoop_conf)
        else f"{arrow_scheme}:{rest}"
    )
