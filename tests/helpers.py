import math

import pandas as pd


def normalise(df: pd.DataFrame, key) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
    return df.sort_values(list(key)).reset_index(drop=True)


def assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, key, rel=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = normalise(got, key), normalise(want, key)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
                a, b = list(a), list(b)
                assert len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel) for x, y in zip(a, b)), (c, i)
            elif a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
                assert b is None or (isinstance(b, float) and math.isnan(b)) or pd.isna(b), (c, i, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert b is not None and not pd.isna(b) and math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9), (c, i, a, b)
            else:
                if isinstance(b, pd.Timestamp) and not isinstance(a, pd.Timestamp) and hasattr(a, "year"):
                    b = b.date() if not hasattr(a, "hour") else b.to_pydatetime()
                assert a == b, (c, i, a, b)
