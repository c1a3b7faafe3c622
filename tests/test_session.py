"""Test the Spark session configuration that jobs apply."""

from quayside.session import VECTORED_READS_SETTING, limit_read_buffers, scoped_settings


def test_limit_read_buffers_disables_vectored_reads_by_default(spark):
    with scoped_settings(spark, {VECTORED_READS_SETTING: "true"}):
        spark.conf.unset(VECTORED_READS_SETTING)
        limit_read_buffers(spark)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        assert hadoop_conf.get(VECTORED_READS_SETTING) == "false"


def test_limit_read_buffers_preserves_explicitly_enabled_vectored_reads(spark):
    with scoped_settings(spark, {VECTORED_READS_SETTING: "true"}):
        limit_read_buffers(spark)
        assert spark.conf.get(VECTORED_READS_SETTING) == "true"
