"""The growing-file source reads each complete line once, however the bytes are chunked.

The dump lines are made up for the test.
"""

import os
import uuid

from tickwatch.plans.runs import fresh_database
from tickwatch.session import shared_dir
from tickwatch.sinks import tables as tb
from tickwatch.streaming.growing import read_growing_dumps

FIELDS = "seq long, msg_type string, c2 string, c3 string, c4 string, price long, qty long, ts string"


def lines(first, last):
    return "".join(f'{n},"T","1","2","101",{1000 + n},{n},"2020-10-30 09:15:{n % 60:02d}"\n' for n in range(first, last))


def test_every_complete_line_once_across_chunks_and_torn_lines(spark, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    dump = folder / "DUMP_20201030_073001.csv_Clean"
    base = os.path.join(shared_dir(spark), "tests", uuid.uuid4().hex)
    database = fresh_database(spark, "test_growing")
    table = f"{database}.lines_read"

    def sink(batch, batch_id):
        tb.overwrite_partitions(tb.with_batch_id(batch, batch_id), table, ["batch_id"])

    def follow():
        # Chunks of 37 bytes cut almost every line in the middle.
        stream = read_growing_dumps(spark, str(folder), FIELDS, chunk_bytes=37)
        stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint").trigger(
            availableNow=True
        ).start().awaitTermination()

    first = lines(1, 40)
    torn = lines(40, 41)
    with open(dump, "w") as handle:
        handle.write(first + torn[:10])
    follow()
    assert spark.table(table).count() == 39
    with open(dump, "a") as handle:
        handle.write(torn[10:] + lines(41, 60))
    follow()
    seqs = sorted(r.seq for r in spark.table(table).collect())
    assert seqs == list(range(1, 60))
    row = spark.table(table).where("seq = 40").first()
    assert (row.msg_type, row.price, row.qty, row.ts) == ("T", 1040, 40, "2020-10-30 09:15:40")
