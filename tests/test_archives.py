"""What a task holds of unpacked archives must not grow with them."""

import io
import tarfile

import pandas as pd

from quarry.sources import archives


def test_archives_leave_in_frames_of_bounded_size(monkeypatch):
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w:gz") as tar:
        text = b"STATION,DATE,TEMP\n" + b"s,2020-01-01,1.5\n" * 25
        member = tarfile.TarInfo("s.csv")
        member.size = len(text)
        tar.addfile(member, io.BytesIO(text))
    monkeypatch.setattr(archives, "FRAME_ROWS", 20, raising=False)
    frames = list(archives.unpack_weather(iter([pd.DataFrame({"content": [packed.getvalue()] * 2})])))
    assert [len(f) for f in frames] == [20, 20, 10] and {f["temp"].sum() for f in frames} == {30.0, 15.0}
