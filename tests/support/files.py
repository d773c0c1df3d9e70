"""Log file I/O helpers that use the JVM's codecs to keep tests independent of the library's format implementations."""

import bz2
import gzip
import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DEFAULT_MODIFIED_AT = datetime(2025, 1, 2, 12, tzinfo=UTC)


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_json_lines(*records):
    return "".join(
        json.dumps(record, separators=(",", ":")) + "\n" for record in records
    )


def write_file(root, path, content, modified_at=DEFAULT_MODIFIED_AT):
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime_ns = (modified_at - EPOCH) // timedelta(microseconds=1) * 1000
    os.utime(file, ns=(mtime_ns, mtime_ns))
    return file


def write_folder(root, files):
    """Write ``{path: content}`` or ``{path: (content, modified_at)}`` and return the folder path as a string."""
    Path(root).mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        write_file(root, path, *(content if isinstance(content, tuple) else (content,)))
    return str(root)


def compress(spark, filename, *text_chunks):
    """Compress text chunks with the codec for the file extension, if any. Spark codecs flush after each chunk."""
    suffix = Path(filename).suffix[1:].lower()
    chunks = [chunk.encode() for chunk in text_chunks]
    if suffix == "gz":
        return b"".join(map(gzip.compress, chunks))
    if suffix == "bz2":
        return bz2.compress(b"".join(chunks))
    if suffix not in ("lz4", "snappy", "zstd", "lzf"):
        return b"".join(chunks)
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    stream = _create_spark_codec(spark, suffix).compressedContinuousOutputStream(buffer)
    for chunk in chunks:
        stream.write(chunk, 0, len(chunk))
        stream.flush()
    stream.close()
    return bytes(buffer.toByteArray())


def decompress(spark, filename, data):
    suffix = Path(filename).suffix[1:]
    if suffix in ("gz", "bz2"):
        return (gzip if suffix == "gz" else bz2).decompress(data)
    if suffix not in ("lz4", "snappy", "zstd"):
        return data
    stream = _create_spark_codec(spark, suffix).compressedContinuousInputStream(
        spark._jvm.java.io.ByteArrayInputStream(data)
    )
    return bytes(stream.readAllBytes())


def encode_tfile(spark, tmp_dir, values, codec="none", block_size=1024, chunk_size=64):
    hadoop = spark._jvm.org.apache.hadoop
    conf = hadoop.conf.Configuration()
    conf.setInt("tfile.io.chunk.size", chunk_size)
    target = Path(tmp_dir, "written.tfile")
    stream = (
        hadoop.fs.FileSystem.getLocal(conf)
        .getRaw()
        .create(hadoop.fs.Path(str(target)), True)
    )
    writer = hadoop.io.file.tfile.TFile.Writer(stream, block_size, codec, None, conf)
    for index, value in enumerate(values):
        for prepare_append, data in (
            (writer.prepareAppendKey, f"key{index}"),
            (writer.prepareAppendValue, value),
        ):
            appender = prepare_append(-1)
            appender.write(data.encode())
            appender.close()
    writer.close()
    stream.close()
    return target.read_bytes()


def decode_tfile(spark, tmp_dir, data):
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = write_file(tmp_dir, "read.tfile", data)
    stream = (
        hadoop.fs.FileSystem.getLocal(conf).getRaw().open(hadoop.fs.Path(str(source)))
    )
    try:
        scanner = hadoop.io.file.tfile.TFile.Reader(
            stream, len(data), conf
        ).createScanner()
        values = []
        while not scanner.atEnd():
            values.append(
                bytes(scanner.entry().getValueStream().readAllBytes()).decode()
            )
            scanner.advance()
        return values
    finally:
        stream.close()


def _create_spark_codec(spark, name):
    codec_factory = getattr(
        getattr(spark._jvm.org.apache.spark.io, "CompressionCodec$"), "MODULE$"
    )
    return codec_factory.createCodec(spark.sparkContext._jsc.getConf(), name)
