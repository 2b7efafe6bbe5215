from rxmirror.cli import main

raise SystemExit(main())
