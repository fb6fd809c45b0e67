import pyarrow as pa

from tickspark.files import Location, remove_work_folders
from tickspark.llm.tasks import prepare_tasks, rebatch_by_key


def test_library_archive_remains_available_to_new_executors_after_cleanup(spark):
    prepare_tasks(spark)
    remove_work_folders()
    (archive,) = spark.sparkContext.listFiles
    assert Location(spark, archive).exists()


def test_rebatch_groups_consecutive_equal_keys_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [group["key"].to_pylist() for group in rebatch_by_key(batches, ["key"])] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]
