"""Jobs that read log directories: formats, codecs, schemas, file pruning and bad input handling."""
