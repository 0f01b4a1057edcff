"""Client for the schema registry, which maps a message's schema id prefix to its writer schema."""

import json
import logging
from dataclasses import replace
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from promolake.functions.avro import AvroSchema
from promolake.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 30
_NOT_FOUND = 404


def register_schema(registry_url: str, subject: str, schema: AvroSchema) -> AvroSchema:
    """Register a schema idempotently and return it with its registry-assigned id."""
    body = json.dumps({"schema": json.dumps(schema.definition())}).encode()
    return replace(
        schema,
        schema_id=_request_json(_versions_url(registry_url, subject), body)["id"],
    )


def fetch_writer_schemas(
    registry_url: str, subject: str, reader_schema: AvroSchema
) -> list[AvroSchema]:
    """Fetch all of a subject's schemas that are compatible with `reader_schema`, including their ids."""
    url = _versions_url(registry_url, subject)
    try:
        versions = _request_json(url)
    except HTTPError as error:
        if error.code == _NOT_FOUND:
            return []
        raise
    schemas = []
    for entry in (_request_json(f"{url}/{version}") for version in versions):
        is_avro = entry.get("schemaType", "AVRO") == "AVRO"
        schema = (
            AvroSchema.parse(entry["id"], json.loads(entry["schema"]))
            if is_avro
            else None
        )
        if schema and schema.provides(reader_schema):
            schemas.append(schema)
        else:
            log.warning(
                "Schema %d of %s cannot be read; its messages will be quarantined",
                entry["id"],
                subject,
            )
    return schemas


def load_folder_schemas(
    fs: HadoopFileSystem, reader_schema: AvroSchema
) -> list[AvroSchema]:
    """Load compatible writer schemas from a directory of `<id>.avsc` files instead of the registry."""
    contents = {
        name: fs.read_text(f"{fs.root}/{name}")
        for name in fs.matching(fs.root, "[0-9]*.avsc")
    }
    schemas = [
        AvroSchema.parse(int(name.removesuffix(".avsc")), json.loads(text))
        for name, text in contents.items()
    ]
    return [schema for schema in schemas if schema and schema.provides(reader_schema)]


def _versions_url(registry_url: str, subject: str) -> str:
    return f"{registry_url.rstrip('/')}/subjects/{quote(subject, safe='')}/versions"


def _request_json(url: str, body: bytes | None = None) -> dict | list:
    request = Request(
        url,
        data=body,
        headers={"Content-Type": "application/vnd.schemaregistry.v1+json"},
    )
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)
