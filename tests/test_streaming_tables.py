"""The landing lines loaded as a stream equal the same lines loaded at once."""

from collections import defaultdict

from rxlake.plans import jobs
from rxlake.schemas import RAW_NAMES
from rxlake.streaming import landing_stream
from tests.csv_brute_force import typed_records
from tests.oracle import duck, normalise


def test_stream_load_equals_batch_typing_once(spark, odd):
    out = jobs.streamed_landing(spark, odd)
    got = landing_stream.loaded_records(spark, out)
    good, bad = typed_records(duck(odd))
    assert got.columns == ["file_path", "record_number", *RAW_NAMES]
    assert normalise(tuple(r) for r in got.collect()) == normalise(good)
    rejected = [(r[0], r[1], r[2], tuple(r[3]), r[4], r[5])
                for r in landing_stream.quarantined_records(spark, out).collect()]
    assert normalise(rejected) == normalise(bad)


def test_stream_totals_equal_batch_totals(spark, sf0001):
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.streaming_state_totals(spark, sf0001).collect()}
    good, _ = typed_records(duck(sf0001))
    idx = {n: i + 2 for i, n in enumerate(RAW_NAMES)}
    acc = defaultdict(lambda: [0, None, None, set()])
    for g in good:
        a = acc[(g[idx["report_year"]], g[idx["prscrbr_state_abrvtn"]])]
        a[0] += 1
        if g[idx["tot_clms"]] is not None:
            a[1] = (a[1] or 0) + g[idx["tot_clms"]]
        if g[idx["tot_drug_cst"]] is not None:
            a[2] = (a[2] or 0) + round(g[idx["tot_drug_cst"]] * 100)
        if g[idx["prscrbr_npi"]] is not None:
            a[3].add(g[idx["prscrbr_npi"]])
    want = {k: (v[0], v[1], None if v[2] is None else v[2] / 100, len(v[3])) for k, v in acc.items()}
    assert normalise(got.items()) == normalise(want.items())
