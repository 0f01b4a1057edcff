"""Test object store access. All buckets, hosts and credentials are fake."""

import pytest

from promolake.plans.remote_landing import object_store_access
from promolake.sources import object_store
from promolake.sources.object_store import (
    BUCKET_SETTING,
    MissingCredentialsError,
    connect_bucket,
)
from tests.helpers import assert_same_rows, get_expected_result, settings

FAKE_CREDENTIALS = {
    "AWS_ACCESS_KEY_ID": "made-up-id",
    "AWS_SECRET_ACCESS_KEY": "made-up-secret",
}


@pytest.fixture
def hadoop_settings(spark):
    return spark.sparkContext._jsc.hadoopConfiguration()


def test_credentials_are_not_required_without_bucket(spark):
    assert connect_bucket(spark, {}) is None


@pytest.mark.parametrize(
    "environment",
    [
        {},
        {"AWS_ACCESS_KEY_ID": "made-up-id"},
        {**FAKE_CREDENTIALS, "AWS_ACCESS_KEY_ID": ""},
    ],
)
def test_missing_credentials_fail_early(spark, environment):
    with settings(spark, {BUCKET_SETTING: "locked"}), pytest.raises(
        MissingCredentialsError
    ):
        connect_bucket(spark, environment)


def test_credentials_and_endpoint_are_scoped_to_bucket(spark, hadoop_settings):
    with settings(
        spark,
        {
            BUCKET_SETTING: "keyed",
            object_store.ENDPOINT_SETTING: "https://store.invalid",
        },
    ):
        assert connect_bucket(spark, FAKE_CREDENTIALS) == "s3a://keyed/promolake"
    assert hadoop_settings.get("fs.s3a.bucket.keyed.secret.key") == "made-up-secret"
    assert (
        hadoop_settings.get("fs.s3a.bucket.keyed.endpoint") == "https://store.invalid"
    )
    assert hadoop_settings.get("fs.s3a.secret.key") != "made-up-secret"


def test_credentials_provider_does_not_require_access_keys(spark, hadoop_settings):
    with settings(
        spark,
        {
            BUCKET_SETTING: "by-role",
            object_store.PROVIDER_SETTING: "example.RoleProvider",
        },
    ):
        connect_bucket(spark, {})
    assert (
        hadoop_settings.get("fs.s3a.bucket.by-role.aws.credentials.provider")
        == "example.RoleProvider"
    )


def test_landing_uses_bucket_paths(
    spark, hadoop_settings, small_dir, tmp_path, monkeypatch
):
    # Replace the S3A connector with a Hadoop ViewFS mount table that maps the bucket to a local directory.
    hadoop_settings.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_settings.set(
        "fs.viewfs.overload.scheme.target.file.impl",
        "org.apache.hadoop.fs.LocalFileSystem",
    )
    hadoop_settings.set("fs.viewfs.mounttable.mounted.linkFallback", tmp_path.as_uri())
    for env_var, value in FAKE_CREDENTIALS.items():
        monkeypatch.setenv(env_var, value)
    with settings(spark, {BUCKET_SETTING: "mounted"}):
        landed = object_store_access(spark, small_dir)
    assert {path.split("/v0")[0] for path in landed.inputFiles()} == {
        "s3a://mounted/promolake/raw/landed_export"
    }
    assert_same_rows(landed, get_expected_result("object_store_access", small_dir))
