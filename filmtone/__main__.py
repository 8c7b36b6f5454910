"""Command line: ``python -m filmtone <command> <base_dir> [out_dir]``.

Commands:
  train        fit and store the model under the shared folder, print the summary
               and the fixed phrase report lines in order
  report       print the fixed phrase report lines of a model trained on the file
  corpus       build the review corpus from stored pages and write the review file
               (``reviews-yyyyMMdd-HHmm.csv``) into out_dir
  predictions  write one ``Result for '<text>': <label>`` line per post into out_dir
"""

from __future__ import annotations

import sys

from filmtone.plans import corpus, experiments, training
from filmtone.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    command, base = argv[0], argv[1]
    spark = build_session()
    if command == "train":
        experiments.model_train(spark, base).show(truncate=False)
        command = "report"
    if command == "report":
        for row in training.phrase_report(spark, base).orderBy("seq").collect():
            print(row.line)
        return 0
    if command == "corpus":
        corpus.corpus_build(spark, base, argv[2])
        return 0
    if command == "predictions":
        training.prediction_report(spark, base, argv[2])
        print(argv[2])
        return 0
    print(__doc__)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
