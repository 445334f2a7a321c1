"""Arrow file system factories for Python tasks, using the session's Hadoop endpoints and credentials."""

import re
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from matchprint.sources.folders import Folder

# Maps S3A settings (without the `fs.s3a.` prefix) to Arrow's S3FileSystem arguments.
_S3_ARGUMENTS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def _s3_arguments(get_settings: Callable[[str], dict], bucket: str) -> dict:
    s3a_conf = get_settings("fs.s3a.") | get_settings(f"fs.s3a.bucket.{bucket}.")
    kwargs = {
        arg_name: s3a_conf[key]
        for key, arg_name in _S3_ARGUMENTS.items()
        if s3a_conf.get(key)
    }
    if s3a_conf.get("connection.ssl.enabled") == "false":
        kwargs["scheme"] = "http"
    if "access_key" not in kwargs and s3a_conf.get("assumed.role.arn"):
        kwargs["role_arn"] = s3a_conf["assumed.role.arn"]
    return kwargs


def get_arrow_filesystem_factory(spark: SparkSession, uri: str) -> tuple[partial, str]:
    """Return an Arrow file system factory that tasks can call, and the path of `uri` in that file system."""

    def get_settings(prefix: str) -> dict[str, str]:
        return dict(
            spark._jsparkSession.sessionState()
            .newHadoopConf()
            .getPropsWithPrefix(prefix)
        )

    parsed_uri = urlsplit(uri)
    path = unquote(parsed_uri.path).rstrip("/")
    if parsed_uri.scheme == "file":
        return partial(fs.LocalFileSystem), path
    if re.fullmatch("s3[an]?", parsed_uri.scheme):
        return (
            partial(fs.S3FileSystem, **_s3_arguments(get_settings, parsed_uri.netloc)),
            parsed_uri.netloc + path,
        )
    if parsed_uri.scheme == "gs":
        endpoint = urlsplit(get_settings("fs.gs.").get("storage.root.url", ""))
        kwargs = {
            "scheme": endpoint.scheme or None,
            "endpoint_override": endpoint.netloc or None,
        }
        return partial(fs.GcsFileSystem, **kwargs), parsed_uri.netloc + path
    if re.fullmatch("abfss?", parsed_uri.scheme):
        account_key = get_settings("fs.azure.account.key.").get(parsed_uri.hostname)
        account = parsed_uri.hostname.partition(".")[0]
        return (
            partial(fs.AzureFileSystem, account, account_key=account_key),
            parsed_uri.username + path,
        )
    prefixes = ("fs.", "dfs.", "hadoop.")
    extra_conf = {
        prefix + name: value
        for prefix in prefixes
        for name, value in get_settings(prefix).items()
    }
    return (
        partial(
            fs.HadoopFileSystem,
            f"{parsed_uri.scheme}://{parsed_uri.netloc}",
            0,
            extra_conf=extra_conf,
        ),
        path,
    )


def resolve_filesystem_factory(spark: SparkSession, folder: str) -> tuple[partial, str]:
    """Call `get_arrow_filesystem_factory` for an existing folder, after Hadoop mount table resolution."""
    return get_arrow_filesystem_factory(spark, Folder(spark, folder).resolved_uri())
